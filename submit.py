"""Entry point for scheduled jobs: `spark-submit --py-files tillstream.zip submit.py COMMAND ...`"""

import sys

from tillstream.cli import main

if __name__ == "__main__":
    sys.exit(main())
