from upliftspark.cli import main

main()
