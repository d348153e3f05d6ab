from pixelyard.cli import main

main()
