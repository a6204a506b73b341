from closecall.llm.cli import main

main()
