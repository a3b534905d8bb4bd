import sys

from salescope.cli import main

sys.exit(main())
