"""Alert rule definitions for cluster nodes."""

from collections.abc import Sequence
from dataclasses import dataclass

from fleetlens.functions.clocks import MINUTE

PING_KEY = "agent.ping"

DBA_TEAM = "Operations-DBA"
MONITORING_TEAM = "Operations-Monitoring"


@dataclass(frozen=True, kw_only=True)
class Rule:
    """Base alert rule. An open problem of ``parent`` or its ancestors suppresses this rule."""

    name: str
    severity: str | None = None
    team: str | None = None
    parent: "Rule | None" = None

    def ancestors(self) -> list["Rule"]:
        """Return all ancestor rules, nearest first."""
        return [self.parent, *self.parent.ancestors()] if self.parent else []


@dataclass(frozen=True, kw_only=True)
class SilenceRule(Rule):
    """Fires when a registered host sends no ``signal`` ("poll" or "ping") for ``seconds``."""

    signal: str
    seconds: int


@dataclass(frozen=True, kw_only=True)
class SustainedRule(Rule):
    """Fires at a poll if ``healthy`` was not true for any poll in the last ``seconds``.

    ``healthy`` is a SQL expression over a poll's status. Polls where it is null are skipped.
    """

    healthy: str
    seconds: int


@dataclass(frozen=True, kw_only=True)
class ChangeRule(Rule):
    """Fires at a poll if ``value`` differs from its previous non-null value.

    ``value`` is a SQL expression over a poll's status. Polls where it is null are skipped.
    """

    value: str


AGENT_UNREACHABLE = SilenceRule(
    name="agent_unreachable", signal="ping", seconds=5 * MINUTE
)
COLLECTOR_BROKEN = SustainedRule(
    name="collector_broken",
    healthy="monitoring_state = 1",
    seconds=5 * MINUTE,
    severity="HIGH",
    team=MONITORING_TEAM,
    parent=AGENT_UNREACHABLE,
)
NO_DATA = SilenceRule(
    name="no_data",
    signal="poll",
    seconds=10 * MINUTE,
    severity="HIGH",
    team=DBA_TEAM,
    parent=COLLECTOR_BROKEN,
)
CONFIG_CHANGED = ChangeRule(
    name="config_changed",
    value="config",
    severity="INFO",
    team=DBA_TEAM,
    parent=NO_DATA,
)
NODE_DOWN = SustainedRule(
    name="node_down",
    healthy="state = 1",
    seconds=5 * MINUTE,
    severity="HIGH",
    team=DBA_TEAM,
    parent=NO_DATA,
)
MEMBERS_CHANGED = ChangeRule(
    name="members_changed",
    value="visible_members",
    severity="HIGH",
    team=DBA_TEAM,
    parent=NO_DATA,
)
MEMBER_UNREACHABLE = SustainedRule(
    name="member_unreachable",
    healthy="failed_members <= 0",
    seconds=16 * MINUTE,
    severity="AVERAGE",
    team=DBA_TEAM,
    parent=NO_DATA,
)

CLUSTER_RULES: Sequence[Rule] = (
    AGENT_UNREACHABLE,
    COLLECTOR_BROKEN,
    NO_DATA,
    CONFIG_CHANGED,
    NODE_DOWN,
    MEMBERS_CHANGED,
    MEMBER_UNREACHABLE,
)
