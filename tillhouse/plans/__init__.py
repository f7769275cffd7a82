"""End-to-end pipelines that chain loads, marts and views. Any scheduler can run or retry them."""
