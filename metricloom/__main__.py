from metricloom.cli import main

main()
