from funnelhouse.cli import main

main()
