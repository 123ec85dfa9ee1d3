"""CLI entry point. Run ``python -m auditlake`` or pass this file to ``spark-submit``."""

from auditlake.cli import main

if __name__ == "__main__":
    main()
