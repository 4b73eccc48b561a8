from flatmarket.cli import main

main()
