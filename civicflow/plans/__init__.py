"""Multi-step plans: the mart refresh and the scheduled entry points."""
