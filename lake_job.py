"""Start a lake job from any folder: ``spark-submit /path/to/lake_job.py <job> --lake URI ...``."""

import sys

from ratelake.jobs.__main__ import main

if __name__ == "__main__":
    sys.exit(main())
