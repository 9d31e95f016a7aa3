from foliovec.cli import main

main()
