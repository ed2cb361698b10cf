"""Entry point for running the corpus jobs with ``python -m casemill.llm``."""

from casemill.llm.cli import main

if __name__ == "__main__":
    main()
