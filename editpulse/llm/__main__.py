"""Command-line entry point for the text operators, with one subcommand per query."""

from editpulse.cli import main
from editpulse.llm.queries import QUERIES

OPTION_HELP = {
    "limit": "the most bytes that a shard may hold",
    "tokenizer": "the tokenizer's JSON file; by default one in $TOKENIZER_DIR",
}

if __name__ == "__main__":
    main(
        commands={query.__name__: query for query in QUERIES}, more_options=OPTION_HELP
    )
