from tagstats.cli import main

main()
