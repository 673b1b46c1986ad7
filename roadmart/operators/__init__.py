"""Generic DataFrame operators; none of them knows about traffic data."""
