"""What any job needs in order to run: a session, scratch space, caches, threads, checkpoints."""
