"""Reading and writing the lake's zones, and registering them in the Spark catalog."""
