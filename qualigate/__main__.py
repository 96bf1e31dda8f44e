import sys

from qualigate.cli import main

sys.exit(main())
