"""A full set of small synthetic input tables covering dirty data and edge cases."""

import random
from datetime import date, datetime, time, timedelta

from salecast.functions.names import feature_names
from tests.support.tables import quote, trade, write_tables
from tests.support.xlsx import MARKET_HEADER, TRADE_HEADER, build_workbook

NAN = float("nan")
COMPANIES = [
    "Alfa",
    "ALFA",
    "Alfa ",
    'd\'Água, "SA"',
    "a:b\\c",
    "",
    "Ａ",
    "𝔘nicórnio",
    "two\nlines",
]
PRODUCTS = [
    "soy",
    "soy",
    "soy",
    "corn",
    "corn",
    "SOY",
    "feijão",
    "o'ats",
    "rice:paddy",
    "",
    None,
]
DAYS = [
    date(2024, 9, 1) + timedelta(offset)
    for offset in range(46)
    if offset % 7 != 3 and not 20 <= offset <= 22
]
HOT_DAY = DAYS[-3]


def write_edge_case_tables(data_dir):
    """Write all input tables to ``data_dir``."""
    rng = random.Random(7)
    trades = _make_trades(rng)
    quotes = _make_quotes(rng)
    models, trees = _make_models(rng)
    write_tables(
        data_dir,
        trades=trades,
        market_quotes=quotes,
        fx_quotes=_make_polls(rng),
        score_log=_scores(rng),
        saved_models=models,
        model_trees=trees,
        forecast_requests=_make_requests(),
        trade_csv_lines=_make_csv_lines(),
        workbooks=_make_workbooks(trades, quotes),
    )


def _random_join_key(rng, day):
    delay = timedelta(
        hours=rng.choice([1, 1, 5, 168, 169, 500]),
        microseconds=rng.choice([0, 0, 400_000]),
    )
    return {
        "product": rng.choice(PRODUCTS),
        "origin_city": rng.choice(["Sorriso", "sorriso ", None]),
        "origin_state": rng.choice(["MT", "MT", "PR", None]),
        "loaded_at": datetime.combine(day or DAYS[25], time()) + delay,
    }


def _make_trades(rng):
    ids = iter(rng.sample(range(-(2**61), 2**61), 2_000))
    rows = []
    for _ in range(800):
        day = rng.choice([*DAYS[4:], None])
        company = rng.choices([*COMPANIES, None], [12, 1, 1, 6, 4, 3, 2, 2, 2, 2])[0]
        amount = rng.choice(
            [
                None,
                NAN,
                0.0,
                -0.0,
                -7.5,
                2.4e6,
                *(rng.randrange(1, 400) / 4 for _ in range(9)),
            ]
        )
        price = rng.choice([None, NAN, 61.37, 99.99, 140.01])
        seller_id = rng.choice([None, 1, 1, 1, rng.randrange(2, 90)])
        rows.append(
            trade(
                next(ids),
                day,
                company,
                amount,
                price=price,
                seller_id=seller_id,
                **_random_join_key(rng, day),
            )
        )
    rows += [{**row, "txn_id": next(ids)} for row in rows[:20]]
    rows += [
        trade(next(ids), HOT_DAY, "Alfa", rng.randrange(400) / 4, price=50.0)
        for _ in range(600)
    ]
    return [
        *rows,
        trade(next(ids), DAYS[0], None, None, product=None),
        trade(next(ids), DAYS[1], "Alfa", 5.0),
        trade(next(ids), DAYS[1], "never sells", -5.0),
        trade(next(ids), DAYS[2], "never sells", -8.0),
        trade(next(ids), DAYS[2], "Alfa", NAN),
        trade(next(ids), DAYS[3], "gone", 3.0),
        trade(next(ids), None, "undated only", 3.0, seller_id=999),
        trade(2**62, DAYS[-1], "newcomer", 9.0, price=70.0),
    ]


def _make_quotes(rng):
    ids = iter(rng.sample(range(10**6), 1_000))
    rows = []
    for _ in range(700):
        day = rng.choice([*DAYS, None])
        destination = rng.choice(["Santos", "SANTOS", "Sorriso", None])
        cbot = rng.choice([None, NAN, 4.25, 11.1])
        rows.append(
            quote(
                next(ids),
                day,
                destination,
                cbot,
                company="Alfa",
                price=NAN,
                **_random_join_key(rng, day),
            )
        )
    rows += [quote(next(ids), DAYS[10], f"Port {port_no}") for port_no in range(40)]
    return rows + [
        quote(next(ids), day, port)
        for day in (HOT_DAY, DAYS[-1], DAYS[-1] + timedelta(1))
        for port in "AB"
    ]


def _make_polls(rng):
    # Synthetic exchange-rate API responses, most of them intentionally malformed.
    bids = [
        '"5.25"',
        "5.5",
        "6",
        "-1.5e0",
        '"5,25"',
        '" 5"',
        '"1e1"',
        '"NaN"',
        "null",
        "true",
        "[5]",
        '{"a": 5}',
    ]
    payloads = [f'{{"USDBRL": {{"bid": {bid}}}}}' for bid in bids]
    payloads += [
        None,
        "",
        "<html>",
        payloads[0][:-1],
        payloads[0].lower(),
        payloads[0] + " x",
        f"[{payloads[0]}]",
    ]
    payloads += [
        f"{payloads[0]}, {payloads[0]}",
        payloads[0].replace('"', "'"),
        payloads[1].replace(" ", "\n"),
    ]
    rows = [
        {
            "poll_id": poll_id,
            "ts": datetime.combine(
                rng.choice(DAYS[5:-4]), rng.choice([time.min, time(12), time.max])
            ),
            "http_status": rng.choice([200, 200, 200, 399, 400, None]),
            "payload": payloads[poll_id % len(payloads)],
        }
        for poll_id in range(200)
    ]
    return rows + rows[::9]


def _scores(rng):
    rows = [
        {
            "run_id": run_id,
            "fold": rng.choice(
                [None] if run_id == 1 else [1, 2] if run_id == 2 else [None, 1, 2, 5]
            ),
            "score_date": day,
            "company": company,
            "probability": rng.choice(
                [None, NAN, 0.0, 0.5, 1.0, 0.25, rng.random(), rng.random()]
            ),
            "scored_at": datetime(2024, 11, 1 + run_id // 2),
        }
        for run_id in range(1, 7)
        for day in rng.sample(
            [DAYS[0] + timedelta(offset) for offset in range(-2, 50)], 30
        )
        for company in rng.sample([*COMPANIES, "stranger"], 6)
    ]
    return rows + rows[::11]


def _make_models(rng):
    def build_subtree(nodes, features, depth):
        node_idx = len(nodes)
        nodes.append({"leaf": rng.uniform(-1, 1)})
        if depth:
            left = build_subtree(nodes, features, depth - 1)
            right = build_subtree(nodes, features, rng.randrange(depth))
            split = {
                "feature": rng.choice(features),
                "cut": rng.choice([-0.5, 0.3, 1.0, 2.0, 4.5, 50.1, 900.1]),
            }
            children = {
                "below": left,
                "above": right,
                "missing": rng.choice([left, right]),
            }
            nodes[node_idx] = {**split, **children, "gain": rng.uniform(0, 50)}
        return node_idx

    models, trees = [], []
    names = [
        "model_20240301000000",
        "model_20240101000000",
        "tmp_model_20240901000000",
        "Model_20241001000000",
    ]
    for model_id, name in enumerate(names, 1):
        companies = [*rng.sample(COMPANIES, 4), "newcomer", "stranger", "no trees"]
        products = ["soy", "unheard of", ["rice:paddy", "corn"][model_id % 2]]
        features = feature_names(
            ["soy", "unheard of", "rice:paddy", "corn"],
            [*companies[:-1], "undated only"],
        )
        features = rng.sample([*features, "unknown"], len(features) + 1)
        metadata = {"companies": companies, "products": products, "features": features}
        models.append({"model_id": model_id, "model_name": name, **metadata})
        for company in [*companies[:-1], "unlisted"]:
            for tree_no, depth in enumerate([0, 3, 4, 8], 1):
                build_subtree(
                    nodes := [], [*features, "amount:gone", "weekday", "month"], depth
                )
                tree_key = {
                    "model_id": model_id,
                    "company": company,
                    "tree_no": tree_no,
                }
                trees.append({"tree_id": len(trees), **tree_key, "nodes": nodes})
    return models, trees


def _make_requests():
    valid = [
        "2024-09-01",
        "2024-09-04",
        " 2024-10-16 ",
        "2024-10-16",
        "2024-10-17",
        "2024-10-17",
        "2024-10-18",
    ]
    extreme = ["2024-08-31", "0001-01-01", "2028-02-29", "9999-12-31"]
    malformed = [
        None,
        "",
        "2024-02-30",
        "2024-9-1",
        "20240901",
        "2024-09-01\n",
        "\t2024-09-01",
        "0000-01-01",
        "٢٠٢٤-09-01",
    ]
    date_texts = [*valid, *extreme, *malformed, "2024-09-01 10:00:00"]
    requested_at = datetime(2024, 11, 1)
    return [
        {"request_id": idx, "requested_at": requested_at, "date_text": text}
        for idx, text in enumerate(date_texts)
    ]


def _make_csv_lines():
    # Synthetic CSV export lines, most of them intentionally malformed.
    suffix = "soy,Sorriso,MT"
    lines = [
        ",".join(TRADE_HEADER),
        f"2024-09-01,10:00:00,Alfa,1,2,3.5,-4,{suffix}",
        f"2024-09-01,10:00:00,Alfa,1,2,3.5,-4,{suffix}",
        '"2024-09-01 23:59:59","","a, ""b""","1","2","3","4"," soy ",Sor"riso,""""',
        "",
        " ",
        ",,,,,,,,,",
        f"2024-02-30,,Alfa,x,2,3,4,{suffix}",
        f"2024-09-01 25:00:00,,Alfa,1,2,3,4,{suffix}",
        f"2024-09-01,,Alfa,1.5,99999999999999999999,3,4,{suffix}",
        f'2024-09-01,,Alfa,1,2,"1.000,5",1e3,{suffix}',
        f"2024-09-01,,Alfa,1,2,NaN, 4,{suffix}",
        f'2024-09-01,,"Alfa,1,2,3,4,{suffix}',
        f'2024-09-01,,"Alfa"x,1,2,3,4,{suffix}',
        f"2024-09-01,,Alfa,1,2,3,{suffix}",
        f"2024-09-01,,Alfa,1,2,3,4,{suffix},",
        '2024-09-01,,Alfa,1,2,3,4,soy,"' + 'long, ""note"" ' * 5_000 + '",MT',
    ]
    numbered_lines = enumerate(lines, 1)
    return [
        {
            "line_id": -line_no,
            "file_name": "a.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in numbered_lines
    ]


def _make_workbooks(trades, quotes):
    def build_sheet(header, rows, date_col):
        columns = [
            {"date": date_col, "time": "trade_time"}.get(name, name.replace(" ", "_"))
            for name in header
        ]
        return [
            header,
            *(
                [None if row.get(name) is NAN else row.get(name) for name in columns]
                for row in rows
            ),
        ]

    first, second, third = (
        build_sheet(TRADE_HEADER, trades[start : start + 250], "trade_date")
        for start in (0, 250, 500)
    )
    market = build_workbook(
        build_sheet(MARKET_HEADER, quotes, "quote_date"), shared_text=False
    )
    # Synthetic input files; the invalid rows, duplicate header column and truncated files are intentional.
    invalid_rows = [["soon", None, "Alfa"], [DAYS[5], None, "Alfa", 1.5], []]
    files = [
        ("revised.xlsx", "trades", 2, build_workbook(first + invalid_rows)),
        ("revised.xlsx", "trades", 1, build_workbook(second)),
        ("revised.xlsx", "trades", 3, build_workbook(third)[:-40]),
        ("tied.xlsx", "trades", 1, build_workbook(second[:20])),
        ("tied.xlsx", "trades", 1, build_workbook(third)),
        ("emptied.xlsx", "trades", 1, build_workbook(first[:9])),
        ("emptied.xlsx", "trades", 2, build_workbook([TRADE_HEADER])),
        (
            "doubled.xlsx",
            "trades",
            1,
            build_workbook([[*TRADE_HEADER, "Amount"], *first[1:]]),
        ),
        ("tied.xlsx", "market", 9, market),
        ("cut.xlsx", "market", 1, market[:100]),
    ]
    return [
        {
            "file_id": idx,
            "file_path": path,
            "kind": kind,
            "received_at": datetime(2024, 11, day),
            "content": content,
        }
        for idx, (path, kind, day, content) in enumerate(files)
    ]
