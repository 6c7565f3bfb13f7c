from mastbook.cli import main

main()
