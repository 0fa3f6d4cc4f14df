"""The star schema: five dimensions, two fact tables, and the jobs that load and publish them."""
