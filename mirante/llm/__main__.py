from mirante.cli import main
from mirante.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
