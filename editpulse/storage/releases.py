"""Publish completed files and folders over existing ones using only renames.

Files are replaced atomically. A rename cannot overwrite a folder, so that takes three renames:
move the new folder in under a hidden name, move the old one out, and give the new one its name.
Replaced folders are retained for rollback and for readers that are still using them.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from editpulse.storage.location import Location, staging_folder

logger = logging.getLogger(__name__)

# Holds backups of replaced folders, each prefixed with the timestamp of its replacement.
REPLACED_FOLDER = "_replaced"

_INCOMING_PREFIX = ".incoming-"


@contextmanager
def replacing(target: Location) -> Iterator[Location]:
    """Yield an output folder that replaces ``target`` when the block exits.

    An existing folder stays intact until then, and is left in place if the write fails. Raises
    if it contains files that Spark did not write.
    """
    if not target.exists():
        yield target
        return
    target.replaceable()
    with staging_folder(target.parent) as staging:
        yield staging / target.name
        release(staging / target.name, target.parent)


def release(
    source: Location, folder: Location, backup_folder: Location | None = None
) -> Location:
    """Move ``source`` into ``folder``, and any existing folder of that name to ``backup_folder``.

    All three must be on one file system. Backups default to ``REPLACED_FOLDER`` under ``folder``.
    """
    target = folder / source.name
    if source.is_folder():
        incoming = folder / f"{_INCOMING_PREFIX}{source.name}"
        if incoming.exists():
            _promote_incoming(incoming, folder, backup_folder)
        source.move_to(incoming)
        _promote_incoming(incoming, folder, backup_folder)
    else:
        source.move_to(target)
    return target


def finalize_releases(folder: Location, backup_folder: Location | None = None) -> None:
    """Promote incoming folders to their final names, including any left by an interrupted run."""
    for incoming in folder.children(_INCOMING_PREFIX):
        _promote_incoming(incoming, folder, backup_folder)


def _promote_incoming(
    incoming: Location, folder: Location, backup_folder: Location | None
) -> None:
    target = folder / incoming.name.removeprefix(_INCOMING_PREFIX)
    if target.exists():
        timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        backup = (
            backup_folder or folder / REPLACED_FOLDER
        ) / f"{timestamp}-{target.name}"
        target.move_to(backup)
        logger.info("The former %s is now %s", target, backup)
    incoming.move_to(target)
