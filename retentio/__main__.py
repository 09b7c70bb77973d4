from retentio.cli import main

main()
