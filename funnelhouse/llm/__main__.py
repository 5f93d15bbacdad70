from funnelhouse.llm.cli import main

main()
