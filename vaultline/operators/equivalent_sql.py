"""Plain SQL statements of the vault models and reports, for cross-checking.

Each constant states in portable SQL (DuckDB dialect) what one job returns,
over views named after the input tables. The test suite runs them in DuckDB
and compares the result with the Spark job, so every statement here is an
independent second implementation of a model, not a code path of the jobs.
"""

from __future__ import annotations


def _live(table: str) -> str:
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY rindexer_id ORDER BY _peerdb_version DESC) = 1) AS l "
            f"WHERE l._peerdb_is_deleted = false")


def _scaled(expr: str, decimals) -> str:
    return f"CAST(CAST({expr} AS VARCHAR) || 'E-' || CAST({decimals} AS VARCHAR) AS DOUBLE)"


_TS = "make_timestamp((1734648023 + (block_number - 21439512) * 12) * 1000000)"


def _stg_deposits(table: str, asset: str, decimals: int) -> str:
    return f"""
SELECT rindexer_id AS deposit_id, contract_address AS vault_address,
       sender AS depositor_address, owner AS beneficiary_address,
       assets AS deposited_assets_raw, shares AS deposited_shares_raw,
       {_scaled('assets', decimals)} AS deposited_assets_normalized,
       {_scaled('shares', decimals)} AS deposited_shares_normalized,
       tx_hash, block_number, block_hash, tx_index, log_index,
       {_TS} AS approximate_timestamp, '{asset}' AS vault_asset, 'deposit' AS transaction_type
FROM {_live(table)}"""


def _stg_withdrawals(table: str, asset: str, decimals: int) -> str:
    return f"""
SELECT rindexer_id AS withdrawal_id, contract_address AS vault_address,
       sender AS withdrawer_address, receiver AS recipient_address, owner AS owner_address,
       assets AS withdrawn_assets_raw, shares AS withdrawn_shares_raw,
       {_scaled('assets', decimals)} AS withdrawn_assets_normalized,
       {_scaled('shares', decimals)} AS withdrawn_shares_normalized,
       tx_hash, block_number, block_hash, tx_index, log_index,
       {_TS} AS approximate_timestamp, '{asset}' AS vault_asset, 'withdrawal' AS transaction_type
FROM {_live(table)}"""


STG_USDC_DEPOSITS_SQL = _stg_deposits("usdc_vault_deposit", "USDC", 6)
STG_USDC_WITHDRAWALS_SQL = _stg_withdrawals("usdc_vault_withdraw", "USDC", 6)
STG_WETH_DEPOSITS_SQL = _stg_deposits("weth_vault_deposit", "WETH", 18)
STG_WETH_WITHDRAWALS_SQL = _stg_withdrawals("weth_vault_withdraw", "WETH", 18)


def _flow_branch(table: str, asset: str, decimals: int, deposit: bool) -> str:
    sign = 1 if deposit else -1
    return f"""
SELECT rindexer_id AS event_id, contract_address AS vault_address, sender AS actor_address,
       owner AS beneficiary_address, {'NULL' if deposit else 'receiver'} AS recipient_address,
       assets AS assets_raw, shares AS shares_raw,
       {_scaled('assets', decimals)} AS assets_normalized,
       {_scaled('shares', decimals)} AS shares_normalized,
       {_scaled(f'(assets * {sign})', decimals)} AS net_assets_flow,
       {_scaled(f'(shares * {sign})', decimals)} AS net_shares_flow,
       tx_hash, block_number, block_hash, tx_index, log_index,
       {_TS} AS approximate_timestamp, CAST({_TS} AS DATE) AS transaction_date,
       '{asset}' AS vault_asset, '{'deposit' if deposit else 'withdrawal'}' AS transaction_type,
       '{'inflow' if deposit else 'outflow'}' AS flow_direction, {sign} AS flow_multiplier
FROM {_live(table)}"""


VAULT_FLOWS_SQL = " UNION ALL ".join([
    _flow_branch("usdc_vault_deposit", "USDC", 6, True),
    _flow_branch("usdc_vault_withdraw", "USDC", 6, False),
    _flow_branch("weth_vault_deposit", "WETH", 18, True),
    _flow_branch("weth_vault_withdraw", "WETH", 18, False),
])

_DEC = "CASE vault_asset WHEN 'USDC' THEN 6 ELSE 18 END"
_DEP = "transaction_type = 'deposit'"
_WD = "transaction_type = 'withdrawal'"

DAILY_VAULT_SUMMARY_SQL = f"""
WITH f AS ({VAULT_FLOWS_SQL}),
g AS (
  SELECT transaction_date, vault_asset, vault_address,
         count(*) AS total_transactions, count(*) FILTER (WHERE {_DEP}) AS deposit_count,
         count(*) FILTER (WHERE {_WD}) AS withdrawal_count,
         count(DISTINCT actor_address) AS unique_users,
         count(DISTINCT actor_address) FILTER (WHERE {_DEP}) AS unique_depositors,
         count(DISTINCT actor_address) FILTER (WHERE {_WD}) AS unique_withdrawers,
         coalesce(sum(assets_raw) FILTER (WHERE {_DEP}), 0) AS da,
         coalesce(sum(assets_raw) FILTER (WHERE {_WD}), 0) AS wa,
         coalesce(sum(shares_raw) FILTER (WHERE {_DEP}), 0) AS ds,
         coalesce(sum(shares_raw) FILTER (WHERE {_WD}), 0) AS ws,
         min(block_number) AS min_block_number, max(block_number) AS max_block_number
  FROM f GROUP BY ALL)
SELECT transaction_date, vault_asset, vault_address,
       CAST(total_transactions AS BIGINT) AS total_transactions,
       CAST(deposit_count AS BIGINT) AS deposit_count,
       CAST(withdrawal_count AS BIGINT) AS withdrawal_count,
       CAST(unique_users AS BIGINT) AS unique_users,
       CAST(unique_depositors AS BIGINT) AS unique_depositors,
       CAST(unique_withdrawers AS BIGINT) AS unique_withdrawers,
       {_scaled('da', _DEC)} AS total_deposits_assets,
       {_scaled('wa', _DEC)} AS total_withdrawals_assets,
       {_scaled('ds', _DEC)} AS total_deposits_shares,
       {_scaled('ws', _DEC)} AS total_withdrawals_shares,
       {_scaled('(da - wa)', _DEC)} AS net_assets_flow,
       {_scaled('(ds - ws)', _DEC)} AS net_shares_flow,
       CASE WHEN deposit_count > 0 THEN {_scaled('da', _DEC)} / deposit_count END AS avg_deposit_size_assets,
       CASE WHEN withdrawal_count > 0 THEN {_scaled('wa', _DEC)} / withdrawal_count END AS avg_withdrawal_size_assets,
       min_block_number, max_block_number
FROM g"""

USER_ACTIVITY_SQL = f"""
WITH f AS ({VAULT_FLOWS_SQL}),
g AS (
  SELECT actor_address AS user_address, vault_asset, vault_address,
         count(*) AS n, count(*) FILTER (WHERE {_DEP}) AS nd, count(*) FILTER (WHERE {_WD}) AS nw,
         min(approximate_timestamp) AS t0, max(approximate_timestamp) AS t1,
         coalesce(sum(assets_raw) FILTER (WHERE {_DEP}), 0) AS da,
         coalesce(sum(assets_raw) FILTER (WHERE {_WD}), 0) AS wa,
         coalesce(sum(shares_raw) FILTER (WHERE {_DEP}), 0) AS ds,
         coalesce(sum(shares_raw) FILTER (WHERE {_WD}), 0) AS ws
  FROM f GROUP BY ALL)
SELECT user_address, vault_asset, vault_address, CAST(n AS BIGINT) AS total_transactions,
       CAST(nd AS BIGINT) AS total_deposits, CAST(nw AS BIGINT) AS total_withdrawals,
       t0 AS first_transaction_time, t1 AS last_transaction_time,
       CAST(t0 AS DATE) AS first_transaction_date, CAST(t1 AS DATE) AS last_transaction_date,
       {_scaled('da', _DEC)} AS total_deposited_assets, {_scaled('wa', _DEC)} AS total_withdrawn_assets,
       {_scaled('(da - wa)', _DEC)} AS net_assets_position,
       {_scaled('ds', _DEC)} AS total_deposited_shares, {_scaled('ws', _DEC)} AS total_withdrawn_shares,
       {_scaled('(ds - ws)', _DEC)} AS net_shares_position,
       CASE WHEN nd > 0 THEN {_scaled('da', _DEC)} / nd END AS avg_deposit_size,
       CASE WHEN nw > 0 THEN {_scaled('wa', _DEC)} / nw END AS avg_withdrawal_size,
       CASE WHEN da > wa THEN 'Net Depositor' WHEN da < wa THEN 'Net Withdrawer' ELSE 'Balanced' END AS user_type,
       CASE WHEN n >= 10 THEN 'High Activity' WHEN n >= 3 THEN 'Medium Activity' ELSE 'Low Activity' END AS activity_level
FROM g"""

_ASSET_DAYS = f"""
f AS ({VAULT_FLOWS_SQL}),
d AS (
  SELECT transaction_date, vault_asset,
         coalesce(sum(assets_raw) FILTER (WHERE {_DEP}), 0) AS dep_raw,
         coalesce(sum(assets_raw) FILTER (WHERE {_WD}), 0) AS wd_raw,
         count(*) AS n
  FROM f GROUP BY ALL)"""


def _round(expr: str) -> str:
    return f"(round_even({expr}, 0) + 0.0)"


VAULT_GROWTH_SQL = f"""
WITH {_ASSET_DAYS},
c AS (SELECT *, sum(dep_raw - wd_raw) OVER (PARTITION BY vault_asset ORDER BY transaction_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_raw FROM d)
SELECT transaction_date, vault_asset,
       {_round(_scaled('(dep_raw - wd_raw)', _DEC))} AS daily_net_flow,
       {_round(_scaled('cum_raw', _DEC))} AS cumulative_net_flow
FROM c ORDER BY transaction_date DESC, vault_asset"""

VAULT_GROWTH_RATE_SQL = f"""
WITH {_ASSET_DAYS},
c AS (SELECT *, sum(dep_raw - wd_raw) OVER (PARTITION BY vault_asset ORDER BY transaction_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_raw FROM d),
s AS (SELECT transaction_date, vault_asset, {_scaled('(dep_raw - wd_raw)', _DEC)} AS daily_net_flow,
             {_scaled('prev_raw', _DEC)} AS previous_cumulative FROM c)
SELECT *, CASE WHEN previous_cumulative IS NULL OR previous_cumulative = 0 THEN NULL
               ELSE daily_net_flow / abs(previous_cumulative) END AS growth_rate
FROM s"""


def _daily_volume(asset: str) -> str:
    return f"""
WITH s AS ({DAILY_VAULT_SUMMARY_SQL})
SELECT transaction_date, vault_asset,
       {_round('total_deposits_assets')} AS daily_deposits,
       {_round('total_withdrawals_assets')} AS daily_withdrawals,
       {_round('net_assets_flow')} AS daily_net_flow,
       deposit_count, withdrawal_count, unique_users
FROM s WHERE vault_asset = '{asset}' ORDER BY transaction_date DESC"""


DAILY_VOLUME_USDC_SQL = _daily_volume("USDC")
DAILY_VOLUME_WETH_SQL = _daily_volume("WETH")

TOP_USERS_SQL = f"""
WITH u AS ({USER_ACTIVITY_SQL})
SELECT user_address, vault_asset, {_round('total_deposited_assets')} AS total_deposited_assets,
       {_round('total_withdrawn_assets')} AS total_withdrawn_assets,
       {_round('net_assets_position')} AS net_assets_position,
       total_transactions, user_type, activity_level, first_transaction_date, last_transaction_date
FROM u ORDER BY 3 DESC, user_address ASC NULLS LAST, vault_asset ASC LIMIT 10"""

VAULT_UTILIZATION_SQL = f"""
WITH s AS ({DAILY_VAULT_SUMMARY_SQL}),
f AS ({VAULT_FLOWS_SQL}),
d AS (
  SELECT transaction_date, vault_asset,
         sum(total_transactions) AS n, sum(unique_users) AS u
  FROM s WHERE transaction_date >= DATE '2025-05-09' - INTERVAL 30 DAY GROUP BY ALL),
r AS (
  SELECT vault_asset,
         coalesce(sum(assets_raw) FILTER (WHERE {_DEP}), 0) AS dep_raw,
         coalesce(sum(assets_raw) FILTER (WHERE {_WD}), 0) AS wd_raw
  FROM f WHERE transaction_date >= DATE '2025-05-09' - INTERVAL 30 DAY GROUP BY ALL),
a AS (SELECT vault_asset, count(*) AS active_days, sum(n) AS n, sum(u) AS u FROM d GROUP BY ALL)
SELECT a.vault_asset, CAST(active_days AS BIGINT) AS active_days, CAST(n AS BIGINT) AS total_transactions,
       CAST(u AS BIGINT) AS total_unique_users,
       {_round(_scaled('dep_raw', "CASE a.vault_asset WHEN 'USDC' THEN 6 ELSE 18 END"))} AS total_volume_deposited,
       {_round(_scaled('wd_raw', "CASE a.vault_asset WHEN 'USDC' THEN 6 ELSE 18 END"))} AS total_volume_withdrawn,
       {_round(_scaled('(dep_raw - wd_raw)', "CASE a.vault_asset WHEN 'USDC' THEN 6 ELSE 18 END"))} AS net_flow_30d,
       {_round(_scaled('dep_raw', "CASE a.vault_asset WHEN 'USDC' THEN 6 ELSE 18 END") + ' / active_days')} AS avg_daily_deposits,
       {_round(_scaled('wd_raw', "CASE a.vault_asset WHEN 'USDC' THEN 6 ELSE 18 END") + ' / active_days')} AS avg_daily_withdrawals
FROM a JOIN r USING (vault_asset)"""

TRANSACTION_SIZES_SQL = f"""
WITH f AS ({VAULT_FLOWS_SQL}),
o AS (SELECT vault_asset, transaction_type, assets_normalized AS v, assets_raw,
             row_number() OVER (PARTITION BY vault_asset, transaction_type ORDER BY assets_normalized) - 1 AS i,
             count(*) OVER (PARTITION BY vault_asset, transaction_type) AS n FROM f)
SELECT vault_asset, transaction_type, CAST(max(n) AS BIGINT) AS transaction_count,
       {_round('min(v)')} AS min_size,
       {_round('max(v) FILTER (WHERE i = floor(0.25 * n))')} AS p25_size,
       {_round('max(v) FILTER (WHERE i = floor(0.5 * n))')} AS median_size,
       {_round('max(v) FILTER (WHERE i = floor(0.75 * n))')} AS p75_size,
       {_round('max(v)')} AS max_size,
       {_round(_scaled('sum(assets_raw)', _DEC) + ' / max(n)')} AS avg_size
FROM o GROUP BY vault_asset, transaction_type ORDER BY 1, 2"""

LARGE_TRANSACTIONS_SQL = f"""
WITH f AS ({VAULT_FLOWS_SQL})
SELECT approximate_timestamp, vault_asset, transaction_type, actor_address,
       {_round('assets_normalized')} AS assets_normalized, tx_hash,
       {_round("assets_normalized * CASE vault_asset WHEN 'USDC' THEN 1.0 ELSE 3000.0 END")} AS estimated_usd_value
FROM f
WHERE transaction_date >= DATE '2025-05-09' - INTERVAL 7 DAY
  AND ((vault_asset = 'USDC' AND assets_normalized > 10000) OR (vault_asset = 'WETH' AND assets_normalized > 3.33))
ORDER BY approximate_timestamp DESC"""

CROSS_VAULT_USERS_SQL = f"""
WITH u AS ({USER_ACTIVITY_SQL})
SELECT a.user_address, a.total_transactions AS usdc_transactions, b.total_transactions AS weth_transactions,
       a.net_assets_position AS usdc_net_position, b.net_assets_position AS weth_net_position
FROM u a JOIN u b ON a.user_address = b.user_address AND a.vault_asset = 'USDC' AND b.vault_asset = 'WETH'"""

STAGING_COVERAGE_SQL = f"""
SELECT 'USDC Deposits' AS model_name, CAST(count(*) AS BIGINT) AS record_count,
       min(approximate_timestamp) AS earliest_timestamp, max(approximate_timestamp) AS latest_timestamp
FROM ({STG_USDC_DEPOSITS_SQL})
UNION ALL SELECT 'USDC Withdrawals', CAST(count(*) AS BIGINT), min(approximate_timestamp), max(approximate_timestamp)
FROM ({STG_USDC_WITHDRAWALS_SQL})
UNION ALL SELECT 'WETH Deposits', CAST(count(*) AS BIGINT), min(approximate_timestamp), max(approximate_timestamp)
FROM ({STG_WETH_DEPOSITS_SQL})
UNION ALL SELECT 'WETH Withdrawals', CAST(count(*) AS BIGINT), min(approximate_timestamp), max(approximate_timestamp)
FROM ({STG_WETH_WITHDRAWALS_SQL})
ORDER BY model_name"""


# ---------------------------------------------------------------- refresh laws

def _live_where(table: str, where: str) -> str:
    return (f"(SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER "
            f"(PARTITION BY rindexer_id ORDER BY _peerdb_version DESC) = 1) AS l "
            f"WHERE l._peerdb_is_deleted = false")


def _flows_seen(where: str) -> str:
    parts = []
    for table, asset, dec, dep in (("usdc_vault_deposit", "USDC", 6, True), ("usdc_vault_withdraw", "USDC", 6, False),
                                   ("weth_vault_deposit", "WETH", 18, True), ("weth_vault_withdraw", "WETH", 18, False)):
        parts.append(_flow_branch(table, asset, dec, dep).replace(f"FROM {_live(table)}", f"FROM {_live_where(table, where)}"))
    return " UNION ALL ".join(parts)


_CUTOFF = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"
_LOAD1 = DAILY_VAULT_SUMMARY_SQL.replace(f"WITH f AS ({VAULT_FLOWS_SQL})", f"WITH f AS ({_flows_seen(f'_peerdb_synced_at < {_CUTOFF}')})")

DAILY_SUMMARY_INCREMENTAL_SQL = f"""
WITH load1 AS ({_LOAD1}),
full_build AS ({DAILY_VAULT_SUMMARY_SQL}),
hw AS (SELECT coalesce(max(transaction_date), DATE '0001-01-01') AS d FROM load1)
SELECT * FROM load1
UNION ALL
SELECT full_build.* FROM full_build, hw WHERE full_build.transaction_date > hw.d"""

# Recomputing touched days must give the same mart as a full build.
DAILY_SUMMARY_UPSERT_SQL = DAILY_VAULT_SUMMARY_SQL
DAILY_SUMMARY_STREAM_SQL = DAILY_VAULT_SUMMARY_SQL


# ---------------------------------------------------------------- logs

_ROUTES = """SELECT table_name, network, lower(trim(contract_address)) AS a, lower(trim(topic0)) AS t0,
                    start_block, end_block FROM subscriptions"""

LOG_SELECT_SQL = f"""
WITH s AS ({_ROUTES}),
m AS (
  SELECT s.table_name, l.network, lower(l.address) AS address, l.topics, l.data, l.tx_hash, l.block_number,
         l.block_hash, l.tx_index, l.log_index, l.landed_at
  FROM chain_logs l JOIN s
    ON l.network = s.network AND lower(l.address) = s.a AND lower(l.topics[1]) = s.t0
   AND l.block_number BETWEEN s.start_block AND s.end_block
  WHERE l.removed = false AND len(l.topics) > 0)
SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY network, block_hash, log_index ORDER BY landed_at) = 1"""

_REPLICATED = ", ".join(f"'{t}'" for t in (
    "core_supply", "core_withdraw", "core_borrow", "core_repay", "core_supply_collateral",
    "core_withdraw_collateral", "core_liquidate", "core_flash_loan", "core_create_market",
    "core_accrue_interest", "allocator_withdrawal", "allocator_reallocate_to", "factory_create_vault",
    "usdc_vault_deposit", "usdc_vault_withdraw", "usdc_vault_accrue_interest", "usdc_vault_reallocate_supply",
    "usdc_vault_reallocate_withdraw", "weth_vault_deposit", "weth_vault_withdraw", "weth_vault_accrue_interest",
    "weth_vault_reallocate_supply", "weth_vault_reallocate_withdraw"))

NONEMPTY_TABLES_SQL = f"""
SELECT table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({LOG_SELECT_SQL})
WHERE table_name IN ({_REPLICATED}) GROUP BY table_name"""

_BLOCK_EPOCH = "(1734648023 + (block_number - 21439512) * 12)"

LOG_LANDING_AUDIT_SQL = f"""
WITH r AS (SELECT lower(trim(contract_address)) AS a, min(start_block) AS lo, max(end_block) AS hi
           FROM subscriptions GROUP BY 1),
l AS (
  SELECT CAST(timezone('UTC', c.landed_at) AS DATE) AS landing_date, c.network, c.block_hash, c.log_index, c.removed,
         r.a IS NOT NULL AND NOT (c.block_number BETWEEN r.lo AND r.hi) AS off_range,
         CAST(floor((epoch_us(c.landed_at) - {_BLOCK_EPOCH.replace('block_number', 'c.block_number')} * 1000000) / 1000000.0) AS BIGINT) AS lag
  FROM chain_logs c LEFT JOIN r ON lower(c.address) = r.a)
SELECT landing_date, CAST(count(*) AS BIGINT) AS landed_rows,
       CAST(count(DISTINCT (network, block_hash, log_index)) AS BIGINT) AS distinct_logs,
       CAST(count(*) - count(DISTINCT (network, block_hash, log_index)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE removed) AS BIGINT) AS removed_rows,
       CAST(count(*) FILTER (WHERE network <> 'ethereum') AS BIGINT) AS other_network_rows,
       CAST(count(*) FILTER (WHERE off_range) AS BIGINT) AS off_range_rows,
       max(lag) AS max_lag_seconds
FROM l GROUP BY landing_date"""


# ---------------------------------------------------------------- change feed

_VALID_JSON = ("CASE WHEN coalesce(json_valid(_peerdb_data), false) "
               "THEN json_type(_peerdb_data) = 'OBJECT' ELSE false END")


def _digits(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,38}}') THEN CAST({expr} AS DECIMAL(38,0)) END"


CDC_REPLICATE_SQL = f"""
WITH p AS (
  SELECT _peerdb_destination_table_name AS table_name,
         coalesce(TRY_CAST(json_extract_string(_peerdb_data, '$.rindexer_id') AS BIGINT),
                  TRY_CAST(json_extract_string(_peerdb_match_data, '$.rindexer_id') AS BIGINT)) AS rindexer_id,
         json_extract_string(_peerdb_data, '$.contract_address') AS contract_address,
         json_extract_string(_peerdb_data, '$.sender') AS sender,
         json_extract_string(_peerdb_data, '$.owner') AS owner,
         CASE WHEN _peerdb_destination_table_name LIKE '%\\_deposit' ESCAPE '\\' THEN NULL
              ELSE json_extract_string(_peerdb_data, '$.receiver') END AS receiver,
         {_digits("json_extract_string(_peerdb_data, '$.assets')")} AS assets,
         {_digits("json_extract_string(_peerdb_data, '$.shares')")} AS shares,
         json_extract_string(_peerdb_data, '$.tx_hash') AS tx_hash,
         TRY_CAST(json_extract_string(_peerdb_data, '$.block_number') AS BIGINT) AS block_number,
         json_extract_string(_peerdb_data, '$.block_hash') AS block_hash,
         json_extract_string(_peerdb_data, '$.network') AS network,
         TRY_CAST(json_extract_string(_peerdb_data, '$.tx_index') AS INTEGER) AS tx_index,
         TRY_CAST(json_extract_string(_peerdb_data, '$.log_index') AS INTEGER) AS log_index,
         _peerdb_timestamp AS version, _peerdb_record_type = 2 AS is_deleted
  FROM (SELECT * FROM change_records WHERE {_VALID_JSON})),
w AS (SELECT * FROM p WHERE rindexer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY table_name, rindexer_id ORDER BY version DESC, is_deleted DESC) = 1)
SELECT table_name, rindexer_id, contract_address, sender, owner, receiver, assets, shares, tx_hash, block_number,
       block_hash, network, tx_index, log_index, version
FROM w WHERE NOT is_deleted"""

CDC_APPLY_STREAM_SQL = CDC_REPLICATE_SQL

_IDENTITY = ("_peerdb_uid, _peerdb_timestamp, _peerdb_destination_table_name, _peerdb_data, _peerdb_record_type, "
             "_peerdb_match_data, _peerdb_unchanged_toast_columns")

CHANGE_FEED_AUDIT_SQL = f"""
WITH c AS (SELECT *, count(*) OVER (PARTITION BY {_IDENTITY}) AS copies FROM change_records),
b AS (SELECT _peerdb_batch_id, max(_peerdb_timestamp) AS mx FROM change_records GROUP BY 1),
w AS (SELECT _peerdb_batch_id, max(mx) OVER (ORDER BY _peerdb_batch_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM b)
SELECT c._peerdb_batch_id AS batch_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE _peerdb_record_type = 0) AS BIGINT) AS inserts,
       CAST(count(*) FILTER (WHERE _peerdb_record_type = 1) AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE _peerdb_record_type = 2) AS BIGINT) AS deletes,
       CAST(count(*) - count(DISTINCT _peerdb_uid) AS BIGINT) AS repeated_records,
       CAST(count(*) FILTER (WHERE NOT {_VALID_JSON}) AS BIGINT) AS bad_payloads,
       min(_peerdb_timestamp) AS min_timestamp, max(_peerdb_timestamp) AS max_timestamp,
       CAST(count(*) FILTER (WHERE _peerdb_timestamp < w.prior) AS BIGINT) AS late_records,
       bool_and(copies > 1) AS replayed
FROM c JOIN w USING (_peerdb_batch_id) GROUP BY c._peerdb_batch_id"""


# ---------------------------------------------------------------- quality and audits

_LIVE_DEPOSITS = """
SELECT * FROM (SELECT 'usdc' AS t, * FROM usdc_vault_deposit UNION ALL SELECT 'weth' AS t, * FROM weth_vault_deposit)
QUALIFY row_number() OVER (PARTITION BY t, rindexer_id ORDER BY _peerdb_version DESC) = 1"""

RECONCILE_COUNTS_SQL = f"""
WITH ours AS (
  SELECT lower(contract_address) AS contract_address, CAST({_TS} AS DATE) AS window_date, count(*) AS n
  FROM ({_LIVE_DEPOSITS}) WHERE _peerdb_is_deleted = false GROUP BY ALL),
theirs AS (
  SELECT lower(contract_address) AS contract_address, CAST({_TS} AS DATE) AS window_date, count(*) AS n
  FROM trusted_deposits GROUP BY ALL)
SELECT coalesce(o.contract_address, t.contract_address) AS contract_address,
       coalesce(o.window_date, t.window_date) AS window_date,
       CAST(coalesce(o.n, 0) AS BIGINT) AS our_count, CAST(coalesce(t.n, 0) AS BIGINT) AS trusted_count,
       CAST(coalesce(o.n, 0) - coalesce(t.n, 0) AS BIGINT) AS difference
FROM ours o FULL OUTER JOIN theirs t ON o.contract_address = t.contract_address AND o.window_date = t.window_date"""

_SAMPLE_FIELDS = ("contract_address", "sender", "owner", "assets", "shares", "block_number", "block_hash",
                  "network", "tx_index")

RECONCILE_SAMPLE_SQL = f"""
WITH s AS (SELECT * FROM ({_LIVE_DEPOSITS}) WHERE _peerdb_is_deleted = false
           ORDER BY assets DESC, tx_hash ASC, log_index ASC LIMIT 100),
j AS (SELECT s.tx_hash, s.log_index, t.tx_hash IS NOT NULL AS found,
             {", ".join(f"CAST(s.{c} AS VARCHAR) AS o_{c}, CAST(t.{c} AS VARCHAR) AS t_{c}" for c in _SAMPLE_FIELDS)}
      FROM s LEFT JOIN trusted_deposits t ON s.tx_hash = t.tx_hash AND s.log_index = t.log_index)
SELECT tx_hash, log_index, 'missing' AS field_name, CAST(NULL AS VARCHAR) AS our_value,
       CAST(NULL AS VARCHAR) AS trusted_value FROM j WHERE NOT found
""" + "".join(f"""UNION ALL SELECT tx_hash, log_index, '{c}', o_{c}, t_{c} FROM j
WHERE found AND o_{c} IS DISTINCT FROM t_{c}
""" for c in _SAMPLE_FIELDS)

BLOCK_GAPS_SQL = """
WITH b AS (
  SELECT DISTINCT 'usdc_vault_deposit' AS table_name, block_number FROM usdc_vault_deposit
  UNION SELECT DISTINCT 'usdc_vault_withdraw', block_number FROM usdc_vault_withdraw
  UNION SELECT DISTINCT 'weth_vault_deposit', block_number FROM weth_vault_deposit
  UNION SELECT DISTINCT 'weth_vault_withdraw', block_number FROM weth_vault_withdraw),
p AS (SELECT table_name, lag(block_number) OVER (PARTITION BY table_name ORDER BY block_number) AS b1,
             block_number AS b2 FROM b WHERE block_number IS NOT NULL)
SELECT table_name, b1 AS gap_start_block, b2 AS gap_end_block, b2 - b1 - 1 AS missing_blocks
FROM p WHERE b1 IS NOT NULL AND b2 - b1 > 3600"""

SOURCE_FRESHNESS_SQL = """
WITH l AS (
  SELECT 'usdc_vault_deposit' AS table_name, max(_peerdb_synced_at) AS latest FROM usdc_vault_deposit
  UNION ALL SELECT 'usdc_vault_withdraw', max(_peerdb_synced_at) FROM usdc_vault_withdraw
  UNION ALL SELECT 'weth_vault_deposit', max(_peerdb_synced_at) FROM weth_vault_deposit
  UNION ALL SELECT 'weth_vault_withdraw', max(_peerdb_synced_at) FROM weth_vault_withdraw
  UNION ALL SELECT 'loose_market_supply', max(_peerdb_synced_at) FROM loose_market_supply),
a AS (SELECT table_name, latest,
             CAST(floor((epoch_us(TIMESTAMPTZ '2025-05-10 00:00:00+00') - epoch_us(latest)) / 1000000.0) AS BIGINT) AS age
      FROM l)
SELECT table_name, latest AS latest_synced_at, age AS age_seconds,
       CASE WHEN latest IS NULL OR age > 86400 THEN 'stale' ELSE 'fresh' END AS status
FROM a"""

EVENT_TABLE_RETYPE_SQL = """
WITH t AS (
  SELECT rindexer_id, lower(regexp_replace(contract_address, '^\\s+|\\s+$', '', 'g')) AS contract_address,
         CASE WHEN octet_length(id) = 32 THEN '0x' || lower(hex(id)) END AS id,
         lower(regexp_replace(caller, '^\\s+|\\s+$', '', 'g')) AS caller, lower(regexp_replace(on_behalf, '^\\s+|\\s+$', '', 'g')) AS on_behalf,
         CASE WHEN regexp_full_match(assets, '[0-9]{1,38}') THEN CAST(assets AS DECIMAL(38,0)) END AS assets,
         CASE WHEN regexp_full_match(shares, '[0-9]{1,38}') THEN CAST(shares AS DECIMAL(38,0)) END AS shares,
         lower(regexp_replace(tx_hash, '^\\s+|\\s+$', '', 'g')) AS tx_hash, TRY_CAST(block_number AS BIGINT) AS block_number,
         lower(regexp_replace(block_hash, '^\\s+|\\s+$', '', 'g')) AS block_hash, network, TRY_CAST(tx_index AS INTEGER) AS tx_index,
         TRY_CAST(log_index AS INTEGER) AS log_index, _peerdb_synced_at, _peerdb_is_deleted, _peerdb_version
  FROM loose_market_supply)
SELECT * FROM t
WHERE regexp_full_match(contract_address, '0x[0-9a-f]{40}') AND regexp_full_match(caller, '0x[0-9a-f]{40}')
  AND regexp_full_match(on_behalf, '0x[0-9a-f]{40}') AND regexp_full_match(tx_hash, '0x[0-9a-f]{64}')
  AND regexp_full_match(block_hash, '0x[0-9a-f]{64}') AND id IS NOT NULL AND assets IS NOT NULL
  AND shares IS NOT NULL AND block_number IS NOT NULL AND tx_index IS NOT NULL AND log_index IS NOT NULL"""


# ---------------------------------------------------------------- user behaviour

USER_DAILY_POSITIONS_SQL = f"""
WITH f AS ({VAULT_FLOWS_SQL}),
d AS (SELECT actor_address AS user_address, vault_asset, transaction_date, count(*) AS flows,
             sum(assets_raw * flow_multiplier) AS net_raw
      FROM f WHERE actor_address IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(net_raw) OVER (PARTITION BY user_address, vault_asset ORDER BY transaction_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM d)
SELECT user_address, vault_asset, transaction_date, CAST(flows AS BIGINT) AS flows,
       {_scaled('net_raw', _DEC)} AS day_net_assets, {_scaled('cum', _DEC)} AS cumulative_net_assets
FROM c"""

USER_COHORT_RETENTION_SQL = f"""
WITH f AS ({VAULT_FLOWS_SQL}),
uw AS (SELECT DISTINCT actor_address, CAST(date_trunc('week', transaction_date) AS DATE) AS week
       FROM f WHERE actor_address IS NOT NULL),
c AS (SELECT actor_address, min(week) AS cohort_week FROM uw GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, uw.week) / 7 AS INTEGER) AS week_offset,
             count(*) AS active_users
      FROM uw JOIN c USING (actor_address) GROUP BY 1, 2)
SELECT a.cohort_week, a.week_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_users AS BIGINT) AS active_users, a.active_users / s.cohort_size AS retention
FROM a JOIN s USING (cohort_week)"""

FLOW_CONCENTRATION_SQL = f"""
WITH f AS ({VAULT_FLOWS_SQL}),
t AS (SELECT vault_asset, actor_address, sum(assets_raw) AS t FROM f
      WHERE transaction_type = 'deposit' AND actor_address IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY vault_asset ORDER BY t DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY vault_asset) AS n FROM t)
SELECT vault_asset, CAST(max(n) AS BIGINT) AS depositors,
       {_scaled('sum(t)', "CASE vault_asset WHEN 'USDC' THEN 6 ELSE 18 END")} AS total_deposited,
       CAST(sum(t) FILTER (WHERE rn <= ceil(n / 100.0)) AS DOUBLE) / CAST(sum(t) AS DOUBLE) AS top_1pct_share,
       CAST(sum(t) FILTER (WHERE rn <= 10) AS DOUBLE) / CAST(sum(t) AS DOUBLE) AS top_10_share
FROM r GROUP BY vault_asset"""

VAULT_SHARE_PRICE_SQL = f"""
WITH f AS ({VAULT_FLOWS_SQL})
SELECT vault_asset, transaction_date, CAST(count(*) AS BIGINT) AS flows,
       CAST(sum(assets_raw) AS DOUBLE) / CAST(sum(shares_raw) AS DOUBLE) * any_value(unit) AS share_price,
       min(CAST(assets_raw AS DOUBLE) / CAST(shares_raw AS DOUBLE) * unit) AS min_price,
       max(CAST(assets_raw AS DOUBLE) / CAST(shares_raw AS DOUBLE) * unit) AS max_price
FROM (SELECT *, CASE vault_asset WHEN 'USDC' THEN 1e12 ELSE 1e0 END AS unit FROM f)
WHERE shares_raw > 0 AND assets_raw IS NOT NULL GROUP BY vault_asset, transaction_date"""
