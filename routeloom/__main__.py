import sys

from routeloom.cli import main

sys.exit(main())
