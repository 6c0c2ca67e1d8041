"""A small hand-written ledger of vault events with edge cases, for golden tests.

All addresses and hashes are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from vaultline.sources.tables import schema_of

USDC_VAULT = "0x" + "a1" * 20
WETH_VAULT = "0x" + "b2" * 20
ADDR = {k: "0x" + (k * 40)[:40].lower() for k in "abcde"}

# (vault, kind, id, sender, block, amount in tokens, deleted)
LEDGER = [
    ("USDC", "deposit", 1, "a", 21439510, "100", False),        # before the anchor block
    ("USDC", "deposit", 2, "b", 21439910, "10000", False),      # 23:59:59, exactly on the threshold
    ("USDC", "deposit", 3, "b", 21439911, "10000.5", False),    # first block of the next day
    ("USDC", "deposit", 4, "c", 21526310, "2.5", False),        # last block of the month; rounds to 2
    ("USDC", "deposit", 5, "c", 21526311, "999", True),         # soft delete
    ("USDC", "withdraw", 1, "a", 21439600, "100", False),       # balanced user; id repeats across tables
    ("USDC", "withdraw", 2, "d", 21526311, "20000", False),     # a day with no deposits
    ("WETH", "deposit", 1, "a", 21439512, "0.1", False),        # anchor block 2024-12-19 22:40:23
    ("WETH", "deposit", 2, "a", 21439911, "0.2", False),
    ("WETH", "deposit", 3, "e", 21526311, "3.4", False),
    ("WETH", "withdraw", 1, "a", 21526310, "0.3", False),
    ("WETH", "withdraw", 2, "e", 21526312, "3.33", False),      # exactly on the threshold
]


def ledger_tables(spark: SparkSession) -> dict[str, DataFrame]:
    rows: dict[str, list] = {n: [] for n in ("usdc_vault_deposit", "usdc_vault_withdraw",
                                             "weth_vault_deposit", "weth_vault_withdraw")}
    import datetime as dt
    synced = dt.datetime(2025, 1, 5)
    for n, (vault, kind, rid, who, block, amount, deleted) in enumerate(LEDGER):
        decimals = 6 if vault == "USDC" else 18
        raw = Decimal(amount).scaleb(decimals).to_integral_value()
        table = f"{vault.lower()}_vault_{kind}"
        address = USDC_VAULT if vault == "USDC" else WETH_VAULT
        tx = "0x" + format(n + 1, "064x")
        envelope = [tx, block, "0x" + format(block, "064x"), "ethereum", 0, n, synced, deleted, 1]
        if kind == "deposit":
            rows[table].append([rid, address, ADDR[who], ADDR[who], raw, raw, *envelope])
        else:
            rows[table].append([rid, address, ADDR[who], ADDR[who], ADDR[who], raw, raw, *envelope])
    return {t: spark.createDataFrame(r, schema_of(t)) for t, r in rows.items()}
