import sys

from pedalflow.cli import main

sys.exit(main())
