import sys

from almoner.cli import main

sys.exit(main())
