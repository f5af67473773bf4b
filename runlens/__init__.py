"""Profile nested JSON documents and turn game-run logs into analytical tables with Spark."""
