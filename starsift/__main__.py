"""Entry point for ``python -m starsift``."""

import sys

from starsift.cli import main

sys.exit(main())
