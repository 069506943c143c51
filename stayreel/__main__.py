from stayreel.cli import main

main()
