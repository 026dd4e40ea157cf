"""Entry point for ``python -m tenorwise`` and ``spark-submit``."""

from tenorwise.cli import main

raise SystemExit(main())
