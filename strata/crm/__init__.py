"""CRM: incremental extraction of five objects, their current state, and revenue reporting."""
