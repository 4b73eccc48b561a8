from flatmarket import cli


def test_cli_options_match_query_parameters():
    command_line = "export_predictions data --columns year_month error --sort-by year_month --no-descending"
    args = cli.build_parser().parse_args(command_line.split())
    assert (args.columns, args.descending, args.model_key) == (
        ["year_month", "error"],
        False,
        "boosted",
    )
    args = cli.build_parser().parse_args(
        "filter_results data --years 2021 2022 --max-pct-error 7.5".split()
    )
    assert (args.years, args.max_pct_error, args.postal_codes) == (
        [2021, 2022],
        7.5,
        None,
    )
