import sys

from screenforge.cli import main

sys.exit(main())
