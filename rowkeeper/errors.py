"""Exceptions raised when a job rejects its input or fails a check."""


class RowkeeperError(Exception):
    """Base class for expected failures, as opposed to bugs or cluster failures."""


class MissingTable(RowkeeperError):
    """The requested table does not exist in the warehouse."""


class WriteConflict(RowkeeperError):
    """A concurrent commit modified the same table first."""


class RejectedFetch(RowkeeperError):
    """A fetch contains invalid input, so none of its data was loaded."""

    def __init__(self, unsound_responses: int, invalid_records: int, first_fault: str):
        summary = (
            f"{unsound_responses} unsound responses, {invalid_records} invalid records"
        )
        super().__init__(f"{summary}; first: {first_fault}")
        self.counts = {
            "unsound_responses": unsound_responses,
            "invalid_records": invalid_records,
        }


class RunAlreadyFinished(RowkeeperError):
    """The run id belongs to a run that is neither in progress nor failed."""


class ConstraintViolation(RowkeeperError):
    """A batch violates a constraint on its target table."""


class RevertConflict(RowkeeperError):
    """A staged row reverts to an earlier version, and the caller has disallowed reverts."""


class DestinationNotEmpty(RowkeeperError):
    """The destination already contains rows that this copy did not write."""


class VerificationFailed(RowkeeperError):
    """The data read back does not match the expected data."""
