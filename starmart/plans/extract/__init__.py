"""Reading and inspecting a delivery of CSV exports."""
