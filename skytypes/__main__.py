from skytypes.cli import main

main()
