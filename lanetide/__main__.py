from lanetide.cli import main

main()
