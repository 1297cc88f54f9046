import sys

from rosterbridge.cli import main

sys.exit(main())
