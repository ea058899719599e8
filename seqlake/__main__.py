from seqlake.cli import main

main()
