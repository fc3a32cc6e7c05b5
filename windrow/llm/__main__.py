from windrow import cli, registry
from windrow.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=registry.discover_jobs(jobs))
