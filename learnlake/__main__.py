from learnlake.cli import main

main()
