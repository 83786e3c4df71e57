from tradetrail.cli import main

main()
