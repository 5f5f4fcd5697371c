from wardlake.cli import main

main()
