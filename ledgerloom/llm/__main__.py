from ledgerloom.cli import discover_jobs, main
from ledgerloom.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs([queries]))
