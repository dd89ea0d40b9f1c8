"""Entry point of ``python -m staymix``, and the application file for ``spark-submit``."""

from staymix.cli import main

if __name__ == "__main__":
    main()
