"""Clusters of free-text insurer spellings that name the same insurer.

A spelling is compared by its core: accents folded, words that name no insurer (legal forms, SEGUROS, COLOMBIA) and spaces
dropped. Two cores are *linked* when at most one letter in four differs, by one edit at most: a wrong, missing or added
letter. One shared word never links two insurers. Clusters are the connected components of the links, however long the chain.

Cores one edit apart share a variant with one letter left out (or are one), so candidates meet under these variants. Few
different cores can share a variant, whatever the number of spellings, so no large group is ever compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.operators.components import connected_components
from retentio.operators.shared import materialize

# Words that do not identify an insurer (legal forms, generic nouns, places, connectors).
GENERIC_WORDS = ("SEGUROS", "SEGURO", "ASEGURADORA", "COMPANIA", "CIA", "GRUPO", "ASISTENCIA", "COLOMBIA", "DE", "DEL",
                 "LA", "LAS", "LOS", "EL", "Y", "SA", "NO")
ACCENTED = "ÁÉÍÓÚÜÑÀÈÌÒÙÂÊÎÔÛ"
PLAIN = "AEIOUUNAEIOUAEIOU"
LETTERS_PER_EDIT = 4


def core_name(name: Column) -> Column:
    """What identifies the insurer in a spelling; empty when every word is generic."""
    folded = F.translate(F.upper(name), ACCENTED, PLAIN)
    words = F.split(F.regexp_replace(folded, r"[^A-Z0-9]+", " "), " ")
    return F.array_join(F.filter(words, lambda w: (F.length(w) > 1) & ~w.isin(list(GENERIC_WORDS))), "")


def core_links(cores: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct ``core`` values that differ by one edit and are long enough for it."""
    variants = F.expr("array_distinct(array_append(transform(sequence(1, length(core)), "
                      "i -> concat(substring(core, 1, i - 1), substring(core, i + 1))), core))")
    keys = materialize(cores.filter(F.length("core") >= LETTERS_PER_EDIT).select("core", F.explode(variants).alias("key")))
    other = keys.select(F.col("core").alias("b"), "key")
    return (keys.withColumnRenamed("core", "a").join(other, "key")
                .filter((F.col("a") < F.col("b")) & (F.levenshtein("a", "b") <= 1)).select("a", "b").distinct())


def insurer_name_clusters(facts: DataFrame) -> DataFrame:
    """Every insurer spelling with its cluster's representative spelling, cluster size and calls."""
    names = materialize(facts.filter(F.col("insurer_key").isNotNull())
                             .groupBy(F.col("insurer_key").alias("name"))
                             .agg(F.count(F.lit(1)).cast("long").alias("calls"))
                             .withColumn("core", core_name(F.col("name"))))
    cores = names.filter("core != ''").select("core").distinct()
    components = connected_components(core_links(cores), "a", "b").withColumnRenamed("node", "core")
    # Spellings of generic words alone form clusters of their own.
    label = F.when(F.col("core") == "", F.concat(F.lit(" "), "name")).otherwise(F.coalesce("component", "core"))
    labelled = materialize(names.join(components, "core", "left").select("name", "calls", label.alias("label")))
    ranked = labelled.groupBy("label").agg(
        F.count(F.lit(1)).cast("long").alias("spellings"),
        F.sum("calls").cast("long").alias("cluster_calls"),
        # Representative: the most-called spelling, the least name among ties.
        F.min_by("name", F.struct(-F.col("calls"), F.col("name"))).alias("cluster"))
    return (labelled.join(ranked, "label")
                    .select(F.col("name").alias("insurer_key"), "cluster", "spellings", "calls", "cluster_calls"))
