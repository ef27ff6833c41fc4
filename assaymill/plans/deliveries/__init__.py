"""Jobs that process site uploads. A delivery should contain one registrations CSV and one results CSV."""
