import sys

from musterbook.cli import main

sys.exit(main())
