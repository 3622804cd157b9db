"""Where data comes from and goes to: landed feeds, the warehouse folder, a relational database."""
