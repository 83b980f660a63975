import sys

from tallygrid.cli import main

sys.exit(main())
