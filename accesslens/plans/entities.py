"""Named queries over the contacts service's snapshots and API request log.

Read queries answer every request of one action at once.  Change queries
apply one action's batch, write the next snapshot(s) under a fresh
location and return the per-request outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import change_feed, changes, duplicates, entities
from accesslens.plans import replay
from accesslens.session import new_work_path, use_utc
from accesslens.sources.tables import read_table
from accesslens.sources.versioned import append_version, new_version, read_latest


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def _write(df: DataFrame, path: str, version: str) -> None:
    append_version(df, path, version=version)


def resolve_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The caller of every authenticated request, or unauthorized."""
    return entities.resolve_tokens(_t(spark, base, "api_requests"), _t(spark, base, "users"))


def current_user(spark: SparkSession, base: str) -> DataFrame:
    """The caller's public profile for each current-user request."""
    return entities.current_user(_t(spark, base, "api_requests"), _t(spark, base, "users"))


def get_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Each get-contact request's contact when the caller owns it."""
    return entities.get_contacts(_t(spark, base, "api_requests"), _t(spark, base, "users"),
                                 _t(spark, base, "contacts"))


def get_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Each get-address request's address when its contact is the caller's."""
    return entities.get_addresses(_t(spark, base, "api_requests"), _t(spark, base, "users"),
                                  _t(spark, base, "contacts"), _t(spark, base, "addresses"))


def list_addresses(spark: SparkSession, base: str) -> DataFrame:
    """The address ids of each requested contact the caller owns."""
    return entities.list_addresses(_t(spark, base, "api_requests"), _t(spark, base, "users"),
                                   _t(spark, base, "contacts"), _t(spark, base, "addresses"))


def search_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Every contact matching each valid search."""
    return entities.search_contacts(_t(spark, base, "api_requests"), _t(spark, base, "users"),
                                    _t(spark, base, "contacts"))


def contact_search_pages(spark: SparkSession, base: str) -> DataFrame:
    """One page of matches per search with totals."""
    return entities.contact_search_pages(_t(spark, base, "api_requests"), _t(spark, base, "users"),
                                         _t(spark, base, "contacts"))


def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    """The field rules each request breaks."""
    return entities.validate_requests(_t(spark, base, "api_requests"))


def export_users(spark: SparkSession, base: str) -> DataFrame:
    """Public view of every user."""
    return entities.export_users(_t(spark, base, "users"))


def export_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Public view of every contact."""
    return entities.export_contacts(_t(spark, base, "contacts"))


def export_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Public view of every address."""
    return entities.export_addresses(_t(spark, base, "addresses"))


def entity_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Contacts and addresses whose parent row is missing."""
    return entities.entity_orphans(_t(spark, base, "users"), _t(spark, base, "contacts"),
                                   _t(spark, base, "addresses"))


def _apply(spark: SparkSession, name: str, result: tuple) -> DataFrame:
    outcomes, *snapshots = result
    root = new_work_path(spark, name)
    version = new_version()
    for i, snap in enumerate(snapshots):
        _write(snap, f"{root}/snapshot_{i}", version)
    return outcomes


def register_users(spark: SparkSession, base: str) -> DataFrame:
    """Apply registrations; write the next users snapshot."""
    return _apply(spark, "register-users", changes.register_users(
        _t(spark, base, "api_requests"), _t(spark, base, "users")))


def create_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Apply contact creations; write the next contacts snapshot."""
    return _apply(spark, "create-contacts", changes.create_contacts(
        _t(spark, base, "api_requests"), _t(spark, base, "users"), _t(spark, base, "contacts")))


def create_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Apply address creations; write the next addresses snapshot."""
    return _apply(spark, "create-addresses", changes.create_addresses(
        _t(spark, base, "api_requests"), _t(spark, base, "users"), _t(spark, base, "contacts"),
        _t(spark, base, "addresses")))


def update_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Apply contact updates; write the next contacts snapshot."""
    return _apply(spark, "update-contacts", changes.update_contacts(
        _t(spark, base, "api_requests"), _t(spark, base, "users"), _t(spark, base, "contacts")))


def update_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Apply address updates; write the next addresses snapshot."""
    return _apply(spark, "update-addresses", changes.update_addresses(
        _t(spark, base, "api_requests"), _t(spark, base, "users"), _t(spark, base, "contacts"),
        _t(spark, base, "addresses")))


def update_users(spark: SparkSession, base: str) -> DataFrame:
    """Apply profile patches; write the next users snapshot."""
    return _apply(spark, "update-users", changes.update_users(
        _t(spark, base, "api_requests"), _t(spark, base, "users")))


def login_logout(spark: SparkSession, base: str) -> DataFrame:
    """Apply logins and logouts; write the next users snapshot."""
    return _apply(spark, "login-logout", changes.login_logout(
        _t(spark, base, "api_requests"), _t(spark, base, "users")))


def delete_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Apply contact deletions; write the next contacts and addresses snapshots."""
    return _apply(spark, "delete-contacts", changes.delete_contacts(
        _t(spark, base, "api_requests"), _t(spark, base, "users"), _t(spark, base, "contacts"),
        _t(spark, base, "addresses")))


def delete_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Apply address deletions; write the next addresses snapshot."""
    return _apply(spark, "delete-addresses", changes.delete_addresses(
        _t(spark, base, "api_requests"), _t(spark, base, "users"), _t(spark, base, "contacts"),
        _t(spark, base, "addresses")))


def apply_api_requests(spark: SparkSession, base: str) -> DataFrame:
    """Replay the whole request log; write the final users, contacts and addresses."""
    return _apply(spark, "api-replay", replay.apply_api_requests(
        _t(spark, base, "api_requests"), _t(spark, base, "users"), _t(spark, base, "contacts"),
        _t(spark, base, "addresses")))


def duplicate_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of each user's contacts that share email addresses or phone numbers."""
    return duplicates.duplicate_contacts(_t(spark, base, "contacts"))


def entity_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Replay the session log, write what it changed in the snapshots as a feed, and return the feed."""
    before = {name: _t(spark, base, name) for name in change_feed.TABLES}
    _, *after = replay.apply_api_requests(_t(spark, base, "session_requests"), *before.values())
    out = new_work_path(spark, "entity-changes")
    append_version(change_feed.change_feed(before, dict(zip(before, after))), out)
    return read_latest(spark, out, schema=change_feed.SCHEMA)
