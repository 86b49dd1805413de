"""Entity resolution: match customer records that refer to the same person."""
