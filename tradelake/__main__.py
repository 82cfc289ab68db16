import sys

from tradelake.cli import main

sys.exit(main())
