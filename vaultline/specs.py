"""Static description of the indexed contracts: vaults, event shapes, block clock.

Vaults and event shapes are data. Adding a vault or an event needs a new entry
here, not new code. Contract addresses and selectors are never fixed here: they
come from the ``subscriptions`` table, which routes each log by (address,
selector) to the event table it feeds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Block clock used to estimate event time from a block number: block 21439512
# was mined at epoch second 1734648023, and a block follows every 12 seconds.
ANCHOR_BLOCK = 21439512
ANCHOR_EPOCH_SECONDS = 1734648023
SECONDS_PER_BLOCK = 12

# Largest amount stored exactly in DECIMAL(38,0): 10^38 - 1.
MAX_DECIMAL38 = 10**38 - 1


@dataclass(frozen=True)
class VaultSpec:
    """One vault: its asset label, token decimals and dashboard settings."""

    key: str                 # table prefix, e.g. "usdc" for usdc_vault_deposit
    asset: str               # label in the marts, e.g. "USDC"
    decimals: int            # asset decimals used to scale amounts
    share_decimals: int      # decimals used to scale shares in staging
    share_unit_decimals: int  # decimals that raw shares carry
    usd_price: float         # fixed price for the large-transaction report
    large_threshold: str     # strict lower bound of a large flow, in tokens

    @property
    def deposit_table(self) -> str:
        return f"{self.key}_vault_deposit"

    @property
    def withdraw_table(self) -> str:
        return f"{self.key}_vault_withdraw"


# The two indexed vaults. The staged models scale shares with the asset decimals;
# prices use the decimals that raw shares carry.
USDC = VaultSpec("usdc", "USDC", 6, 6, 18, 1.0, "10000")
WETH = VaultSpec("weth", "WETH", 18, 18, 18, 3000.0, "3.33")
VAULTS: tuple[VaultSpec, ...] = (USDC, WETH)
VAULTS_BY_ASSET = {v.asset: v for v in VAULTS}
VAULT_TABLES = tuple(t for v in VAULTS for t in (v.deposit_table, v.withdraw_table))

USER_TYPES = ("Net Depositor", "Net Withdrawer", "Balanced")
ACTIVITY_LEVELS = ("High Activity", "Medium Activity", "Low Activity")


# Field kinds of an event payload.
ADDRESS = "address"     # 20-byte address in a 32-byte word
BYTES32 = "bytes32"     # 32-byte value, kept as 0x + 64 hex digits
UINT256 = "uint256"     # unsigned integer, exact up to 10^38 - 1
INT64 = "int64"         # unsigned integer narrowed to BIGINT
STRING = "string"       # dynamic UTF-8 string behind an offset word
CAP_ARRAY = "cap_array"  # dynamic array of (bytes32, (uint128, uint128))


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    indexed: bool


@dataclass(frozen=True)
class EventShape:
    """Payload layout of one event, fields in ABI order."""

    key: str
    fields: tuple[Field, ...]
    per_vault: bool = False
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def indexed(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.indexed)

    @property
    def words(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if not f.indexed)

    def topic_of(self, name: str) -> int:
        """1-based topic position of an indexed field."""
        return 1 + [f.name for f in self.indexed].index(name)

    def word_of(self, name: str) -> int:
        """0-based data word position of a non-indexed field."""
        return [f.name for f in self.words].index(name)


def _shape(key: str, spec: str, per_vault: bool = False) -> EventShape:
    """Parse ``"name:kind[*], ..."`` where ``*`` marks an indexed field."""
    fields = []
    for part in spec.split(","):
        name, kind = part.strip().split(":")
        indexed = kind.endswith("*")
        fields.append(Field(name, kind.rstrip("*"), indexed))
    return EventShape(key, tuple(fields), per_vault)


A, B, U = ADDRESS, BYTES32, UINT256

# The 26 event shapes of the subscribed contracts, payload fields in ABI order.
SHAPES: tuple[EventShape, ...] = (
    # lending core
    _shape("core_supply", f"id:{B}*, caller:{A}*, on_behalf:{A}*, assets:{U}, shares:{U}"),
    _shape("core_withdraw", f"id:{B}*, caller:{A}, on_behalf:{A}*, receiver:{A}*, assets:{U}, shares:{U}"),
    _shape("core_borrow", f"id:{B}*, caller:{A}, on_behalf:{A}*, receiver:{A}*, assets:{U}, shares:{U}"),
    _shape("core_repay", f"id:{B}*, caller:{A}*, on_behalf:{A}*, assets:{U}, shares:{U}"),
    _shape("core_supply_collateral", f"id:{B}*, caller:{A}*, on_behalf:{A}*, assets:{U}"),
    _shape("core_withdraw_collateral", f"id:{B}*, caller:{A}, on_behalf:{A}*, receiver:{A}*, assets:{U}"),
    _shape("core_liquidate", f"id:{B}*, caller:{A}*, borrower:{A}*, repaid_assets:{U}, repaid_shares:{U}, "
                             f"seized_assets:{U}, bad_debt_assets:{U}, bad_debt_shares:{U}"),
    _shape("core_flash_loan", f"caller:{A}*, token:{A}*, assets:{U}"),
    _shape("core_create_market", f"id:{B}*, market_params_loan_token:{A}, market_params_collateral_token:{A}, "
                                 f"market_params_oracle:{A}, market_params_irm:{A}, market_params_lltv:{U}"),
    _shape("core_accrue_interest", f"id:{B}*, prev_borrow_rate:{U}, interest:{U}, fee_shares:{U}"),
    _shape("core_set_fee", f"id:{B}*, new_fee:{U}"),
    # public allocator
    _shape("allocator_withdrawal", f"sender:{A}*, vault:{A}*, id:{B}*, withdrawn_assets:{U}"),
    _shape("allocator_reallocate_to", f"sender:{A}*, vault:{A}*, supply_market_id:{B}*, supplied_assets:{U}"),
    _shape("allocator_set_admin", f"sender:{A}*, vault:{A}*, admin:{A}"),
    _shape("allocator_set_fee", f"sender:{A}*, vault:{A}*, fee:{U}"),
    _shape("allocator_transfer_fee", f"sender:{A}*, vault:{A}*, amount:{U}, fee_recipient:{A}*"),
    _shape("allocator_set_flow_caps", f"sender:{A}*, vault:{A}*, config:{CAP_ARRAY}"),
    # vaults (both vaults share these shapes)
    _shape("vault_deposit", f"sender:{A}*, owner:{A}*, assets:{U}, shares:{U}", True),
    _shape("vault_withdraw", f"sender:{A}*, receiver:{A}*, owner:{A}*, assets:{U}, shares:{U}", True),
    _shape("vault_accrue_interest", f"new_total_assets:{U}, fee_shares:{U}", True),
    _shape("vault_reallocate_supply", f"caller:{A}*, id:{B}*, supplied_assets:{U}, supplied_shares:{U}", True),
    _shape("vault_reallocate_withdraw", f"caller:{A}*, id:{B}*, withdrawn_assets:{U}, withdrawn_shares:{U}", True),
    _shape("vault_set_cap", f"caller:{A}*, id:{B}*, cap:{U}", True),
    _shape("vault_set_fee", f"caller:{A}*, new_fee:{U}", True),
    _shape("vault_skim", f"caller:{A}*, token:{A}*, amount:{U}", True),
    # vault factory
    _shape("factory_create_vault", f"new_vault:{A}*, caller:{A}*, initial_owner:{A}, initial_timelock:{INT64}, "
                                   f"asset:{A}*, name:{STRING}, symbol:{STRING}, salt:{B}"),
)
SHAPES_BY_KEY = {s.key: s for s in SHAPES}


def shape_of_table(table_name: str) -> EventShape:
    """Shape that decodes an event table, e.g. usdc_vault_deposit -> vault_deposit."""
    for v in VAULTS:
        prefix = f"{v.key}_vault_"
        if table_name.startswith(prefix):
            return SHAPES_BY_KEY["vault_" + table_name[len(prefix):]]
    return SHAPES_BY_KEY[table_name]


def tables_of_shape(shape_key: str) -> list[str]:
    """Event table names fed by one shape."""
    if SHAPES_BY_KEY[shape_key].per_vault:
        suffix = shape_key[len("vault_"):]
        return [f"{v.key}_vault_{suffix}" for v in VAULTS]
    return [shape_key]


ALL_EVENT_TABLES = tuple(t for s in SHAPES for t in tables_of_shape(s.key))

# Event tables that the warehouse replicates: those that received logs and are
# relevant to the models (fee, admin, cap, skim and flow-cap events are not).
REPLICATED_TABLES = (
    "core_supply", "core_withdraw", "core_borrow", "core_repay", "core_supply_collateral",
    "core_withdraw_collateral", "core_liquidate", "core_flash_loan", "core_create_market",
    "core_accrue_interest", "allocator_withdrawal", "allocator_reallocate_to",
    "factory_create_vault",
) + tuple(f"{v.key}_vault_{s}" for v in VAULTS
          for s in ("deposit", "withdraw", "accrue_interest", "reallocate_supply", "reallocate_withdraw"))
