from textlens.cli import main

main()
