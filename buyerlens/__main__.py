import sys

from buyerlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
