from flatmarket import cli
from flatmarket.llm.queries import QUERIES

cli.main(
    parser=cli.build_parser(
        QUERIES, "flatmarket.llm", "Training data for language models on Spark."
    )
)
