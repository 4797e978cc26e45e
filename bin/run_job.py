"""Launcher for spark-submit: ``spark-submit --py-files streamlens.zip bin/run_job.py <job> ...``."""

from streamlens.cli import main

raise SystemExit(main())
