from meterlens.cli import main

main()
