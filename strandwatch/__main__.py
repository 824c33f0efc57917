import sys

from strandwatch.cli.main import main

sys.exit(main())
