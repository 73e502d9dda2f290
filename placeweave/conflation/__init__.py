"""Match POIs to places and build venue records from the matches."""
