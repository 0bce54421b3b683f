import sys

from tablewash.cli import main

sys.exit(main())
